"""Structured Streaming jobs over landing folders of CSV files and track deliveries.

Each job can be restarted without losing or duplicating rows. None uses a watermark, because
deliveries and their resent duplicates can arrive arbitrarily late.
"""
