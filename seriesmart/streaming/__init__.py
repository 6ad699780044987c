"""Tables maintained incrementally with Structured Streaming.

Values can be revised months later and late data must not be dropped, so there are no
watermarks. The state store is therefore only used for aggregates keyed by time period. State that
grows with data volume is kept in the target table, into which each micro-batch is merged.
"""
