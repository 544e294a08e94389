"""DataFrame -> DataFrame operators over landed and clean bars."""
