"""Player and game models, trained with Spark ML on features from Spark aggregations."""
