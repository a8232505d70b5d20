"""Models trained on declared catalog metadata to predict missing metadata."""
