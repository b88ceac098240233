"""Readers of the landed feeds, hand-fed files and twin store exports."""
