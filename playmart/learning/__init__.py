"""Models trained on listening data. Training is distributed; only coefficients are collected."""
