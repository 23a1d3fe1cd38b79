"""Column expressions that give the same results whether ANSI mode is on or off."""
