"""Continuous and incremental versions of the sales cleaning and weekly roll-up."""
