{{harvest('obis')}}
