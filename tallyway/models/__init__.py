"""Models trained on ratings and text. Both their inputs and their parameters are tables."""
