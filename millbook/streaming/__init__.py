"""Tables updated by Structured Streaming as source files arrive."""
