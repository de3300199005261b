"""Reports and analyses built from the operators, one function per job."""
