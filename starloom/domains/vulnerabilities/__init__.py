"""Software vulnerabilities: advisories, exploit feeds and patch priority."""
