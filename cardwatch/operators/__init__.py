"""DataFrame-to-DataFrame operators: conforming, windows, features, messages and routing."""
