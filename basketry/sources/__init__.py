"""Readers for Parquet tables, rating exports and the text output of mining runs. Inputs are never modified."""
