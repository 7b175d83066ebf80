"""The twelve analytics marts, implemented as DataFrame transformations."""
