"""Test inputs and sequential reference implementations used to verify the Spark jobs."""
