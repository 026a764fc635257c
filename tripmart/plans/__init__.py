"""Jobs composed from operators; each takes the session and the input folder."""
