"""Spark SQL expression builders.

They return SQL strings rather than ``Column`` objects, so a panel with hundreds of features costs
one JVM call per column instead of one per arithmetic operator.
"""
