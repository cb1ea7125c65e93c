"""The queries, each as a function of input DataFrames and as a (spark, root) form."""
