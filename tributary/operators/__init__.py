"""DataFrame -> DataFrame steps of the pipeline, shared by batch and streaming
jobs: feed filtering and decoding (``feed``), current state (``silver``),
reporting marts (``gold``), change histories (``history``) and data-quality
audits (``audits``)."""
