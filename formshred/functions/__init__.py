"""Column functions: the form parser UDF, ids and value classifiers."""
