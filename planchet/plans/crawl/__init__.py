"""Jobs that plan and evaluate crawls from recorded API calls. They make no network requests."""
