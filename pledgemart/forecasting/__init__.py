"""Forecasting: churn features and scores, revenue forecasts and MRR projections."""
