"""Sources and sinks: files, databases, image hosts and vector stores."""
