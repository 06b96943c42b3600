"""Kerbline: a road crash warehouse and its analytics, built on Spark DataFrames."""
