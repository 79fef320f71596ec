"""Standalone model build stages and the pipeline that chains them."""
