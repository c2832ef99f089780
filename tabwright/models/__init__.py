"""Estimators and hyperparameter tuning.

Each estimator reads the ``features`` vector and the ``actual`` target, and its model adds a ``predicted`` column.
"""
