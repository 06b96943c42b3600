"""Reporting views and the periodic report for each local government area."""
