"""Jobs that train models on historical data to improve on the frequency and priority heuristics.

Each model is trained on data available at a cutoff time and evaluated on outcomes after it.
"""
