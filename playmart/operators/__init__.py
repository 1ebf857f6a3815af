"""Generic DataFrame operators, independent of the music domain.

Each is designed for skewed inputs, where a single key or a single group of duplicate rows may
account for a large share of the data.
"""
