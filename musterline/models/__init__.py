"""Small statistical models, fitted with Spark aggregations.

Predictive models are trained only on meetings before a ``cutoff`` date, so the rows they return
for later dates serve as a holdout set.
"""
