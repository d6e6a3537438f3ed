"""Jobs that apply manual curator input: entries, title corrections and variants."""
