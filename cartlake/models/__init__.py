"""Models trained on the data lake. Training saves a model; scoring needs only its artifacts."""
