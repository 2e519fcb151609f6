SELECT dmin, dmax FROM bounds
