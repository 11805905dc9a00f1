"""Statistical models of the dataset. Rows are processed only in Spark tasks; the fitted parameters are small tables."""
