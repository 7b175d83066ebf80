"""Live tables, maintained incrementally with Structured Streaming.

Late data is never dropped: an order can be corrected months afterwards, so there are no watermarks.
Results are independent of batch boundaries, arrival order and restarts.
"""
