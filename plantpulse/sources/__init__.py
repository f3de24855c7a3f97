"""Sources and sinks: plant exports, landed CSV drops, the message log, archives."""
