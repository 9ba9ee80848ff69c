"""Models trained on earlier months to validate or impute values in the latest month."""
