"""Report operators: pure ``DataFrame -> DataFrame`` functions over events."""
