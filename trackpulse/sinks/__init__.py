"""Writers: the keyed share table, topic records, quarantine and catalog."""
