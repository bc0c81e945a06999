"""The retail star schema composed from the generic operators."""
