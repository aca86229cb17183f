from chargeatlas.cli import main

main()
