"""Models trained on job histories."""
