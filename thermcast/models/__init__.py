"""Demand models. Each fits and scores all zones at once, taking and returning DataFrames."""
