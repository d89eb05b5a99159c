"""Individual load steps that can be run in isolation to debug a load."""
