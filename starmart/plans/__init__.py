"""The arrivals star model and the plans built on it: cleaning, warehouse writes, reports."""
