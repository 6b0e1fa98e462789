"""Search service operations: daily releases and model promotion."""
