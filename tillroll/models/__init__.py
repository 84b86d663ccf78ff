"""Models trained on invoice history, using Spark for feature engineering and Spark ML for fitting."""
