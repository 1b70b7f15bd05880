"""Register the shared pytest fixtures for all tests."""

pytest_plugins = ["tests.support.fixtures"]
