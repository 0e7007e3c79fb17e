"""Schemas, table readers, the CSV feed and the model state tables."""
