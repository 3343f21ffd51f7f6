"""Models trained on full tables: linear regression, logistic regression and a recommender."""
