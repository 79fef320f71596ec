"""Credit default models: MLlib training, hyperparameter search, feature elimination and scoring."""
