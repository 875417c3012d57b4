${searched}
