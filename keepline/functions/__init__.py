"""Column expressions. Everything here runs inside the JVM and works with ANSI mode on or off."""
