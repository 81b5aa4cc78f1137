"""lifeline: entity lifecycle analytics on Spark.

Dated snapshots of entities that change name (and lack a source key) are
loaded, cleaned, given a stable identity, and turned into a daily behaviour
fact, period roll-ups, cohort retention and dashboard metrics.  Every step is
a DataFrame transformation; nothing is collected except scalars.
"""

from lifeline.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
