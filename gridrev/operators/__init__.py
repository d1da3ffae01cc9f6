"""DataFrame operators over readings, Silver and broker records."""
