"""Inputs and stored models: typed tables, raw rating lines and factor-model folders."""
