"""Streaming for the view and ad topics: sources, the warehouse loader and the tables it updates."""
