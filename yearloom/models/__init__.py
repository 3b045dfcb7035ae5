"""Lightweight statistical models of a sheet, as alternatives to filling missing values with zero.

Every model is fitted on all rows. Only the model parameters, a few numbers per year column, are
collected to the driver.
"""
