"""Prediction and estimation models. Models with a cutoff are trained only on data from before it."""
