"""Jobs: each function takes a SparkSession and the folder of input tables,
builds its plan from the operators and returns the result DataFrame.  Jobs
that store tables write them first and return what was stored."""
