"""Models trained on the catalogue. Training and scoring both run on the cluster."""
