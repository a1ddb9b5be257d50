"""Analyses and batch jobs, one package per domain.

Within each package, modules transform DataFrames or write job outputs, ``queries`` exposes them as
named queries over an input location, and ``sql`` holds the reference SQL for the results.
"""
