"""Query plans: each public function takes (spark, base_dir) or DataFrames
and returns a lazy DataFrame built from the operators."""
