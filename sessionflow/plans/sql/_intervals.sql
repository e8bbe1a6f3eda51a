{{events}},
{{run_cuts}}
