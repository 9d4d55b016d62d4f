[\s\v\x1c-\x1f\x85\pZ]
