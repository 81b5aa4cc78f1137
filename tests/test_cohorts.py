from lifeline.plans import cohorts


def test_curves_by_dimension_sum_to_overall(spark, odd):
    overall = {r["periods_elapsed"]: r["cohort_size"] for r in cohorts.cohort_curves(spark, odd).collect()}
    for dim in ("account_status", "vocation", "world"):
        per = {}
        for r in cohorts.cohort_curves(spark, odd, dim).collect():
            per[r["periods_elapsed"]] = per.get(r["periods_elapsed"], 0) + r["cohort_size"]
        assert per == overall
