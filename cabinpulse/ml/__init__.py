"""Text feature extraction, classifier training, and batch and streaming inference."""
