"""Site-level cluster bootstrap, with the confidence intervals and hypothesis tests built on it."""
