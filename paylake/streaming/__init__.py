"""Structured Streaming jobs over the payment-event log and bronze tables.

Every query is checkpointed and runs with ``availableNow``: it processes what
is there, in as many micro-batches as the source needs, and stops.  Rerun on
the same checkpoint it continues where it stopped, so restarts neither lose
nor repeat events.
"""
